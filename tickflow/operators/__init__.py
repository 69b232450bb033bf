"""DataFrame -> DataFrame operators over trades, alerts, topic records and frames."""
