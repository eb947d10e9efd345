from bankmart.cli import main

raise SystemExit(main())
