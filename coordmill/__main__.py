"""``python -m coordmill <job> ...`` runs the command line in coordmill.cli."""

from coordmill.cli import main

raise SystemExit(main())
