"""Customer service jobs: comments, comment moderation and consultations."""
