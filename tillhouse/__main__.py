"""CLI entry point. Run ``python -m tillhouse``, or pass this file to ``spark-submit``."""

from tillhouse.cli import main

if __name__ == "__main__":
    main()
