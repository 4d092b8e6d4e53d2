"""Configuration for lake zones on an S3-compatible object store."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for Hadoop's S3A connector, whose JARs must be on Spark's classpath.

    Without keys, S3A uses its default credential provider chain, which includes the instance role.
    """

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)
    proxy_host: str | None = None
    proxy_port: int | None = None
    path_style: bool = True
    tls: bool = True

    def __post_init__(self) -> None:
        if bool(self.access_key) != bool(self.secret_key):
            raise ValueError("an access key and a secret key must be given together")
        if self.proxy_port is not None and not self.proxy_host:
            raise ValueError("a proxy port needs a proxy host")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **options
    ) -> ObjectStore:
        """Build a config from the standard AWS environment variables, keeping credentials out of code and logs."""
        return cls(
            access_key=environment.get("AWS_ACCESS_KEY_ID"),
            secret_key=environment.get("AWS_SECRET_ACCESS_KEY"),
            session_token=environment.get("AWS_SESSION_TOKEN"),
            **options,
        )

    def spark_settings(self) -> dict[str, str]:
        """Return Spark settings that resolve both ``s3a://`` and ``s3://`` paths to this store."""
        # These option and class names are defined by the S3A connector.
        hadoop_conf = {
            "fs.s3.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.tls).lower(),
            "fs.s3a.proxy.host": self.proxy_host,
            "fs.s3a.proxy.port": self.proxy_port,
            "fs.s3a.aws.credentials.provider": self._credentials_provider(),
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.session.token": self.session_token,
        }
        return {
            f"spark.hadoop.{key}": str(value)
            for key, value in hadoop_conf.items()
            if value
        }

    def _credentials_provider(self) -> str | None:
        if not self.access_key:
            return None
        if self.session_token:
            return "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"
        return "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
