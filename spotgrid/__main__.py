"""Command-line entry point."""

from spotgrid.cli import main

if __name__ == "__main__":
    main()
