"""Back-office operations on the silver layer: pricing, invoicing, dunning, shipment tracking and return labels."""
