import pytest

pytest.register_assert_rewrite(
    "tests.brute_force", "tests.query_checks", "tests.support"
)
