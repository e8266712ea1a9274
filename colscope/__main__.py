"""Entry point for ``python -m colscope``."""

from colscope.cli import main

if __name__ == "__main__":
    main()
