"""funnelworks: growth and product analytics for a mobile app, as Spark jobs.

The jobs read landed vendor payloads (ad, app-store, video and social reports,
raw app events, user-journey records), normalise them into keyed tables with
idempotent merges, profile devices and users, and compute cross-channel
reports such as daily summaries, paid and organic splits, leaderboards and
acquisition funnels.
"""

__version__ = "0.1.0"
