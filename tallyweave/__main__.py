"""Entry point for ``python -m tallyweave`` and ``spark-submit``."""

from tallyweave.cli import main

if __name__ == "__main__":
    main()
