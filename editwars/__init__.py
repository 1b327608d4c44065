"""Edit-conflict analytics for wiki dumps, built on Spark.

The package reads article and edit-history dumps, counts reverts and bot
edits, extracts citations, categories and infoboxes, scores how contested
each article is, and breaks the scores down by cited host, infobox, category,
time and citation-title topic.

Layout:

* ``functions`` -- ``Column -> Column`` building blocks (wikitext rules,
  tokenizing, sampling hashes).
* ``sources`` -- readers and writers: raw tables, page XML, dump listings,
  JDBC, partitioned and versioned table sinks.
* ``operators`` -- ``DataFrame -> DataFrame`` transformations.
* ``plans`` -- jobs and reports that read the raw tables of a dump folder,
  compose operators and return (and where the job stores) a DataFrame.
* ``streaming`` -- Structured Streaming variants of the ingest jobs.
"""

__version__ = "0.1.0"
