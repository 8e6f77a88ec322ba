"""Jobs that report on claim frequency, losses and driving."""
