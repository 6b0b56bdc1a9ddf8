"""Entry point for ``python -m eventshare`` and for ``spark-submit``."""

from eventshare.cli import main

if __name__ == "__main__":
    main()
