"""Silver layer: cast each feed's types, apply its drop rules and add row-level derived columns."""
