"""Row-level security, column masking and audit logging.

Row filters are always applied before masking, so a mask never affects row visibility or
KPI results.
"""
