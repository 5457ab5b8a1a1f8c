"""Entry point for ``python -m oncoweave`` and ``spark-submit``."""

from oncoweave.cli import main

if __name__ == "__main__":
    main()
