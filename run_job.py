"""Entry point for spark-submit. Accepts the same arguments as ``python -m tillstream``."""

from tillstream.cli import main

if __name__ == "__main__":
    main()
