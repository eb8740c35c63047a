"""reelpulse: Spark jobs that relate attention to films on social media to how the films perform."""
