"""serialcast: free-to-paid revenue estimation for serialized fiction, on Spark.

The library turns landed collection responses and raw snapshot tables into
typed tables, checks their quality, derives engagement and retention features
from each title's opening free episodes, fits and compares regressors of
purchases per paid episode, and scores whole catalogs with a support band that
says how well the training data covers each estimate.

Every operator is a function from DataFrames to DataFrames; the functions in
:mod:`serialcast.jobs` wire them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
