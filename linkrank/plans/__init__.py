"""Physical execution utilities: scratch storage, partitioning, skew handling and global ordering."""
