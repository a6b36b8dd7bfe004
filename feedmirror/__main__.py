from feedmirror.cli import main

raise SystemExit(main())
