"""Gold layer: silver tables joined into reporting tables for support staff and policy analysts.

Join keys must match exactly, and null keys never match. Silver retains duplicate ids, so a duplicate parent row fans
out its child rows here; ``validate_references`` reports how often that happens.
"""
