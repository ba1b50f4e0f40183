"""DataFrame-to-DataFrame operators over ticks, metrics, alerts and the audience."""
