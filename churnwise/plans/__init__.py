"""Runnable jobs: each reads the tables it needs from a data folder and returns a DataFrame.

Every function here takes ``(spark, data_dir)``; ``as_of`` defaults to the session setting
``churnwise.as_of`` or the calibrated snapshot date.
"""
