"""Generic DataFrame operators for dimensional modelling.

All operators assume that keys may be heavily skewed. They pre-aggregate before shuffling,
structure joins so that Spark can split skewed partitions, and use a plain window only when the
number of rows per key is bounded, for example by the number of calendar days.
"""
