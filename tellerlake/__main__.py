"""CLI entry point for ``python -m tellerlake`` and ``spark-submit``."""

from tellerlake.cli import main

if __name__ == "__main__":
    main()
