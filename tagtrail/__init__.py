"""Route, enrich and analyse a web shop's session log and product changelog with PySpark."""
