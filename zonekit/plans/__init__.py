"""Named queries over a store folder: each takes ``(spark, folder)``."""
