"""Entry point for ``python -m legwork`` and ``spark-submit``."""

from legwork.cli import main

raise SystemExit(main())
