from linkrank.cli import main

raise SystemExit(main())
