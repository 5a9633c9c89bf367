"""Make a warehouse available to plain SQL."""

from aftersale.advisor import tools
from aftersale.jobs import metric_views
from aftersale.jobs.refresh import publish_layer
from aftersale.shop import Shop
from aftersale.sources.releases import Release
from aftersale.sources.warehouse import Warehouse


def register_warehouse(warehouse: Warehouse) -> None:
    """Register the current tables, the metric views and the advisor's lookups in this session.

    A refresh publishes its tables itself, but without a metastore they are gone with its session. The table functions
    always last for one session.
    """
    shop = Shop.from_warehouse(warehouse)
    for layer, tables in shop.layers.items():
        if isinstance(tables, Release):
            publish_layer(warehouse, layer, tables)
    for view in metric_views.get_available_views(warehouse).values():
        metric_views.register_sql_function(view, shop.gold[view.source])
    tools.register_sql_functions(shop)
