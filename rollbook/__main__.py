"""Entry point for ``python -m rollbook``."""

from rollbook.cli import main

if __name__ == "__main__":
    main()
