"""cvelens: container-vulnerability analytics on Apache Spark.

Scanner reports are ingested into scan headers and findings, findings are ranked
for remediation, per-scan and historical features feed an isolation forest and a
random-forest risk model, and predictions drive recommendations, alerts, fleet
reports and exports.  Every job is a DataFrame-to-DataFrame function so Catalyst
plans the whole chain; I/O happens only in ``cvelens.sources`` and the jobs in
``cvelens.plans`` and ``cvelens.streaming``.
"""

from cvelens.session import build_session, checkpoint_root, DEFAULT_AS_OF

__all__ = ["build_session", "checkpoint_root", "DEFAULT_AS_OF"]
