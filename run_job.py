"""Entry point for spark-submit; takes the same arguments as `python -m reelcast`."""

from reelcast.__main__ import main

if __name__ == "__main__":
    main()
