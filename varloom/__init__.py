"""varloom: cohort-scale variant annotation and inheritance filtering on Spark.

The library turns multi-sample VCF records into one row per alternate allele,
annotates the alleles against population frequencies, clinical databases,
region tracks, gene panels, gene scores and transcript models, and then finds
candidate variants that fit an inheritance pattern in trios, families, couples,
twins and case/control groups.

Every operator is a plain function from DataFrames to a DataFrame, so steps
compose with ``DataFrame.transform`` and Catalyst sees one lazy plan.
"""

from varloom.session import get_spark

__all__ = ["get_spark"]
