"""Entry point for `python -m filmkin`."""

from filmkin.cli import main

if __name__ == "__main__":
    main()
