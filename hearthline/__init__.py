"""Process-quality analytics for a heat-treatment line, built on PySpark.

The library turns sensor logs and inspection counts into one feature row per production lot,
models the lot's defect rate, explains the model, and searches for settings that lower the rate.
"""
