"""storefront: an e-commerce data warehouse built on Spark DataFrames.

Raw clickstream records, database change envelopes and daily table snapshots
are turned into dimensions, facts, daily / trailing / to-date summaries and
reports.  Every model is a function from DataFrames to a DataFrame; the
:class:`storefront.plans.warehouse.Warehouse` object wires them together for
one business date.
"""

__all__ = ["Warehouse"]


def __getattr__(name):
    if name == "Warehouse":
        from storefront.plans.warehouse import Warehouse

        return Warehouse
    raise AttributeError(name)
