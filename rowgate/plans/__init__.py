"""The retail model, its query functions and its layer jobs."""
