"""Operators that transform DataFrames into other DataFrames or models.

The operators share four table schemas:

* a *corpus* has ``doc_id``, ``labels`` and ``body``;
* *documents* replace ``body`` with ``tokens``;
* *scored* documents replace ``tokens`` with ``n_tokens`` and ``scores`` (one score per class);
* *predictions* add ``prediction`` and its ``score``.

Extra columns are passed through. Scoring requires ``doc_id`` to be unique.
"""
