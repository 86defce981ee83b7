"""The two pipelines that transform raw data into five business tables.

The cleansing pipeline (``silver``, then ``gold``) repairs values where possible and keeps every
record whose keys are present. The strict pipeline (``validated``, then ``curated``) makes no
repairs and accepts only records that pass every validation check.
"""
