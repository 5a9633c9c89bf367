"""Order, invoice and return analytics for an online shop, on Apache Spark."""

from aftersale.session import build_session, configure
from aftersale.shop import Shop, open_shop
from aftersale.sources.warehouse import Warehouse

__all__ = ["Shop", "Warehouse", "build_session", "configure", "open_shop"]
