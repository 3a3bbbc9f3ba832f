"""The batch jobs, by subject.

In each package, ``queries`` holds the entry points, which take a session and a folder of input tables. Those that save
something also take an ``output_dir``, by default a new folder in shared storage. The other modules hold the
transformations, from DataFrames to DataFrames.
"""
