"""Entry point for ``python -m stocksieve`` and ``spark-submit``."""

from stocksieve.cli import main

if __name__ == "__main__":
    main()
