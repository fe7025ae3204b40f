"""Generic, skew-tolerant DataFrame operators with no address-specific logic."""
