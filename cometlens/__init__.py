"""cometlens: moving-target monitoring for wide-field sky surveys, on Spark.

The library turns a survey's raw tables (target catalogue, night log, exposure
footprints, predicted positions, found observations, photometry and image tiles)
into detections, image stacks, light curves, outburst scores and nightly reports.
Every operator is a plain function from DataFrames to a DataFrame, so the same
code serves one new night or a reprocessing of the whole archive.
"""

__version__ = "0.1.0"
