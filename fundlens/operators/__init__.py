"""DataFrame-to-DataFrame building blocks.

``flatten``      documents to rounds, investments, profiles and portfolios
``clean``        legacy JSON-wrapped staging cells to typed columns
``metrics``      cutoff sums, change, top-k, salted joins for hot keys
``investors``    investor discovery and routing to the document of each type
``feed``         response classification and typed documents from the feed
``similarity``   MinHash signatures, LSH candidates, exact Jaccard
``graph``        connected components, breadth-first hops, PageRank
``sizing``       partition counts that follow the data
"""
