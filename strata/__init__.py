"""strata: layered RAW -> STAGE -> MART analytics of yearly wide case-count tables on Spark."""

__version__ = "0.1.0"
