"""The strata package: layered refinement of purchase tables on Spark."""
