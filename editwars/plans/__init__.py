"""Jobs and reports over the raw tables of one dump folder.

Every public function takes ``(spark, source_dir, **parameters)`` and returns
a DataFrame. Shared derived tables (revisions, page totals, edit facts,
articles, citations, scores, scored citations) are built through a
``Warehouse`` once per application and read back from storage afterwards.
"""
