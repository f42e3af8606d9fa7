"""A stock-market data warehouse on PySpark: prices, company data, screens and fundamentals."""

from marketloom.functions.dates import Period
from marketloom.session import get_session
from marketloom.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse", "get_session"]
