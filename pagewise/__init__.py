"""pagewise: document structure and relevance ranking on Spark.

The library turns tables of page-layout trees (pages -> blocks -> lines ->
spans, as produced by a PDF layout parser) into document structure and
ranked answers for whole corpora at once:

* ``operators.pages``      current pages, span and line tables
* ``operators.features``   typographic line features and per-document z-scores
* ``operators.labels``     current human heading labels
* ``operators.headings``   heading groups, levels, outlines, corpus headings
* ``operators.paragraphs`` paragraph rebuilding from layout lines
* ``operators.sections``   nearest heading above each paragraph (as-of join)
* ``operators.requests``   persona/task request validation and document sets
* ``operators.relevance``  n-gram TF-IDF per document set, cosine top-k
* ``operators.summaries``  extractive refined texts
* ``operators.report``     one JSON answer per request
* ``operators.training``   balancing, splitting, MLP heading classifier
* ``operators.stats``      per-document and per-collection statistics
* ``streaming``            micro-batch upserts of pages, labels and requests
* ``plans``                end-to-end jobs and ready-made queries

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, windows, joins and aggregations.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
