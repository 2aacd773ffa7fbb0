from clickloom.cli import main

raise SystemExit(main())
