"""Entry point for ``python -m reelfactor`` and ``spark-submit``."""

from reelfactor.cli import main

if __name__ == "__main__":
    main()
