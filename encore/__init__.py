"""encore: a Spark-native music-streaming warehouse.

Turns raw listener activity logs and a song catalog into a star schema
(one song-play fact, user / song / artist / time dimensions), checks the
declared constraints, and runs the reports a data team builds on top of it.

Every transformation is a DataFrame -> DataFrame function built from Spark's
own operators, so Catalyst plans, prunes and pushes filters down and the work
spreads over however many executors the session has.
"""

__version__ = "0.1.0"
