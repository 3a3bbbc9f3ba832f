"""CLI entry point. Run with ``python -m lapledger`` or pass as the application file to ``spark-submit``."""

from lapledger.cli import main

if __name__ == "__main__":
    main()
