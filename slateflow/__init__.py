"""slateflow: personalised slate re-ranking with cascading LinUCB bandits on Spark.

Every job is a lazy DataFrame transformation built from native Spark
expressions: slates are exploded into candidates, scored with a per-product
linear model plus an exploration bonus, re-ordered per customer, and the
add-to-cart clicks are turned into cascade feedback that is folded back into
the product models as running sums.
"""

from slateflow.config import BanditConfig, DEFAULT_CONFIG

__all__ = ["BanditConfig", "DEFAULT_CONFIG"]
