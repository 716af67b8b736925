"""NumPy kernels that run inside Spark tasks, on one Arrow batch at a time.

They implement the few operations that native Spark expressions cannot. Which rows are processed
together is always determined by the joins and groupings in :mod:`seaquilt.operators`.
"""
