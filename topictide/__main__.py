"""Entry point for ``python -m topictide`` and for ``spark-submit``."""

from topictide.cli import main

if __name__ == "__main__":
    main()
