"""Entry point for ``python -m farflung`` and for ``spark-submit``."""

from farflung.cli import main

if __name__ == "__main__":
    main()
