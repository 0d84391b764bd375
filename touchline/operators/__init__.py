"""DataFrame-to-DataFrame transformations, independent of storage paths. ``touchline.plans`` persists their results."""
