"""Preparing text corpora for language-model training.

Filtering, near-duplicate detection, benchmark decontamination, language
identification, token files, packing, sharding and archive input and output,
each as a Spark job over whole tables. Modules that run Python on executors
call :func:`tradeledger.session.ship_package` first, so that workers can import
this package wherever they start.
"""
