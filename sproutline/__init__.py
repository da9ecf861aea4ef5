"""Growth analytics on Spark for archives of code-hosting activity events."""

__version__ = "0.1.0"
