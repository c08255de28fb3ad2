"""Clean, link, geocode and map hand-typed historical records with PySpark."""

from recordlens.session import build_session
from recordlens.settings import Study

__all__ = ["Study", "build_session"]
