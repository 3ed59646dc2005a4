"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

A job reads the raw tables it needs, runs the operators of
``riskloom.operators`` as one lazy plan and returns the resulting DataFrame.
Jobs that maintain tables write them under the session's shared checkpoint
folder and return what they read back.
"""
