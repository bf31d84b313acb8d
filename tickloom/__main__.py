"""Entry point for ``spark-submit`` and ``python -m tickloom``."""

from tickloom.cli import main

if __name__ == "__main__":
    main()
