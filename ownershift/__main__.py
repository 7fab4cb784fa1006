"""Entry point for ``python -m ownershift`` and ``spark-submit``."""

from ownershift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
