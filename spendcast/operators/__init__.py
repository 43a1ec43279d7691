"""DataFrame-to-DataFrame operators for the panel, features, ledger, monitor and models."""
